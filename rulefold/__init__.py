"""rulefold: consolidate and reconcile product configuration data on Spark.

Three families of jobs, all written as DataFrame plans:

* rule squashing - collapse repeated multi-line configuration rules into their
  distinct bodies per product family, recording which items and rule numbers
  use each body (``rulefold.operators.squash``);
* reconciliation - line up wide item extracts from several systems field by
  field and report where they disagree (``rulefold.operators.reconcile``);
* family split - cut large rule and value extracts into one dataset per
  product family, the unit of work for squashing (``rulefold.operators.families``).

``rulefold.plans`` holds the ready-made jobs that read a folder of tables and
return a DataFrame; ``rulefold.streaming`` keeps some of them current while
the extracts arrive as streams.
"""

__version__ = "0.1.0"
