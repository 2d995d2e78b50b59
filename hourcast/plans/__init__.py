"""Reports and jobs over a folder of landed tables, one function each."""
