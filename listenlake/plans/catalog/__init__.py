"""Reports on artists, albums, genres and tracks."""
