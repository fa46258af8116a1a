"""Tables for the two study reports, defining each chart's filters, labels and thresholds."""
