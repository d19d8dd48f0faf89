"""DataFrame operators: message classification, running totals, sequences and words."""
