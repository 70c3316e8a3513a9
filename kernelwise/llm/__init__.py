"""Operators for preparing language-model training data at corpus scale.

Every operator takes DataFrames and column names and returns a DataFrame;
``queries`` applies them to the tables of one folder.  Nothing else in the
library imports this subpackage.
"""
