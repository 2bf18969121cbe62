"""End-to-end jobs over table locations, and the named queries over a data folder."""
