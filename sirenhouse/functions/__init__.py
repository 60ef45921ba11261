"""Column expressions for parsing and normalizing raw strings.

All expressions use only built-in Spark functions, accept any input without raising in ANSI mode, and are
independent of the session time zone.
"""
