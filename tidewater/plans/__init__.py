"""Jobs and queries, each a function of a session and the folder of landed tables."""
