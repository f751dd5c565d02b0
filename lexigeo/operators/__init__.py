"""DataFrame-to-DataFrame operators over posts, messages, cubes and sketches."""
