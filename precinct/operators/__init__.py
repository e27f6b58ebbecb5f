"""Generic DataFrame operators, independent of the incident domain."""
