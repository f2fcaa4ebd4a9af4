"""Generic DataFrame operators. They accept any table, column names and number of classes, and write no output."""
