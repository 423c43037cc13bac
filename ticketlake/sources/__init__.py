"""Sources and sinks: landed tables, raw JSON responses, the id listing,
the remote ticket API, snapshot tables and the relational report table."""
