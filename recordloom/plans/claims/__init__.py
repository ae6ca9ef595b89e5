"""Jobs for health claim documents, relational tables and history."""
