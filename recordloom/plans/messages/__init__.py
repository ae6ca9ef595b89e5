"""Messages sent to members: views, retention, searches and counts."""
