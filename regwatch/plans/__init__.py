"""End-to-end jobs over the landing tables under a folder."""
