"""Training-data preparation: text extraction, de-duplication, filtering and packing.

Each module holds one operator that takes DataFrames and returns a DataFrame,
and the job that applies it to a folder of tables.  Nothing outside this
package imports it.
"""
