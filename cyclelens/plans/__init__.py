"""Jobs: each takes a session and a landing folder and returns its result DataFrame."""
