"""The weekly reports, each a lazy DataFrame built from the logs."""
