"""Jobs: the operators composed over raw tables, with the outputs they write.

Every job takes a Spark session and the folder of raw tables, and returns a
DataFrame. Jobs that publish results write them under the output root
(``cohortkit.output.dir``) and return what they wrote.
"""
