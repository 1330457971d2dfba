"""Writers: the lakehouse, the serving table, topic messages and JDBC tables."""
