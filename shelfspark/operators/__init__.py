"""Generic DataFrame operators, independent of any site layout."""
