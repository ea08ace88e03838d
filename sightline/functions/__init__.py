"""Column expressions for the fields of a report line (see ``fields``)."""
