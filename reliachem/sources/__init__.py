"""Reading and writing: project tables, CSV, result stores, bundles, workbooks."""
