"""Jobs for activity data uploaded in batches by wearable devices."""
