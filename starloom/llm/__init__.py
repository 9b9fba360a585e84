"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  ``queries`` holds the jobs that
apply them to a data folder.  The rest of the library does not depend on this
package.
"""
