"""Jobs for claim archives exported from a database as files of XML records."""
