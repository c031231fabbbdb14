"""DataFrame transformations. They depend on column names but not on storage paths."""
