"""Writers: text and CSV folders, changelog tables, JDBC upserts, message topics,
key-value stores, per-partition writers and fan-out to several sinks."""
