"""Query plans: each function reads the tables of a data folder and returns a DataFrame."""
