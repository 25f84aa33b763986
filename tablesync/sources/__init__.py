"""Readers and decoders for catalogs, snapshots, change logs and paginated APIs."""
