"""What the library needs from the cluster: a session, files, scratch space and table sizes."""
