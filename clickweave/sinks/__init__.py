"""Writers: CSV folders, hour-bucketed text files, JDBC tables, broker-shaped records."""
