SELECT * FROM resolved_aliases
