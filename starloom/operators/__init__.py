"""Generic DataFrame-to-DataFrame warehouse operators, independent of any specific table or column."""
