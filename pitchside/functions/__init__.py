"""Column expressions for parsing the site's text formats. All run in the JVM and never raise on malformed input."""
