"""Reading raw tables, CSV extracts, and storing tables in the shared folder."""
