"""DataFrame-to-DataFrame operators over report lines and saved counts."""
