"""Generic DataFrame operators of the warehouse: keys, history, ranking, lists, tests, samples."""
