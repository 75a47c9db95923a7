"""Jobs over a data folder: read the tables, run a query, return or write its rows."""
