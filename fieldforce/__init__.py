"""fieldforce: field-sales analytics on Spark.

Cleans raw CRM exports of sales reps, prescribers (HCPs), calls and monthly
prescriptions into typed tables, and answers the commercial questions asked of
them: which prescribers have untapped potential, which are called less often
than planned, what each rep earns against quota, and how prescriptions move in
months with each kind of contact. Everything is a DataFrame-to-DataFrame
function, so Catalyst plans the work and it runs unchanged on a cluster.
"""

__version__ = "0.1.0"
