"""Jobs: each reads the study's tables from a folder and returns one result DataFrame."""
