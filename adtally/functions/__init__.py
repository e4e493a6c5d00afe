"""Column expressions: publication instants from text, typing and rounding of measures."""
