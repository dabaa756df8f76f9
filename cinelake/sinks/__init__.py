"""Writers: warehouse loads over a database connection and sorted table layouts."""
