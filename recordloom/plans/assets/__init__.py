"""Jobs for asset state, locations and fleet reporting."""
