"""DataFrame transformations, from raw sheet lines to recommendations and reports."""
