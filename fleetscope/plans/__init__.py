"""Query entry points over a folder of tables, daily jobs and nested reports."""
