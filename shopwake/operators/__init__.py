"""Generic DataFrame operators for change data capture (CDC) and skew handling, with no business logic."""
