"""Reading landed topics and text lines; writing result topics, quarantines and tables."""
