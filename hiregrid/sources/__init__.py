"""Sources and sinks: landed tables, the raw archive, the table store, CSV."""
