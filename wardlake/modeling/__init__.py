"""Length-of-stay prediction from features available at admission."""
