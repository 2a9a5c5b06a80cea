"""tessera: tabular data-science workflows as Spark DataFrame jobs.

The package loads, cleans, joins and summarises tables; builds time-window
features and categorical encodings; splits data, selects features and trains
classifiers; fits and diagnoses regressions; and computes the bounded tables
behind histograms, densities and other charts.  Every operator takes and
returns a DataFrame so that Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
