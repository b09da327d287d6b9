"""Column builders: text, labels, geo maths, weekly slots and row ids."""
