"""Jobs that keep results current while rows arrive as streams."""
