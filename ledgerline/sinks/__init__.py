"""Writers for files, JDBC tables, REST endpoints and wide-column stores."""
