"""Jobs built from the sources and operators: ingest, report, catalog queries."""
