"""Reports and analyses, each implemented as a function that takes DataFrames and returns a DataFrame."""
