"""Writers: staging and mart stores, CSV and JDBC exports, table layouts."""
