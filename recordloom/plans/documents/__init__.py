"""Jobs that process folders of notes, web pages and plan documents."""
