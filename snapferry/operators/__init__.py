"""Generic DataFrame operators. They take table and column names as arguments and are independent of any data model."""
