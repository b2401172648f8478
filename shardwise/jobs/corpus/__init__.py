"""Jobs that analyze a line-based text corpus and its file catalog."""
