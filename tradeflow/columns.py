"""Column name constants for the flow tables, named after the terms used in the documentation."""

YEAR = "year"
EDITION = "hs_version"
END_USE = "end_use"
SOURCE = "source_country_iso3c"
EXPORTER = "exporter_iso3c"
CONSUMER = "consumer_iso3c"
CHANNEL = "consumption_source"
NAME = "sciname"
CUSTOMS_NAME = "sciname_hs_modified"
TONNES = "consumption_live_t"
KG_PER_PERSON = "consumption_percap_live_kg"

# The composite key of a flow, and its measure columns.
LABEL_COLUMNS = (
    YEAR,
    EDITION,
    END_USE,
    SOURCE,
    EXPORTER,
    CONSUMER,
    CHANNEL,
    NAME,
    CUSTOMS_NAME,
)
QUANTITY_COLUMNS = (TONNES, KG_PER_PERSON)

# Columns that identify the trade route from producer to consumer.
ROUTE_COLUMNS = (SOURCE, EXPORTER, CONSUMER, CHANNEL)

# Columns added by the species split.
RANK = "taxon_rank"
REPORTED_NAME = "reported_name"
PROVENANCE = "data_source"
