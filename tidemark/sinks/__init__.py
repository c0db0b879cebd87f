"""Writers: files, delimited tables, databases, key-value stores, search indexes and queues."""
