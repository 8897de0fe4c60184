"""fleetlens: Spark jobs for plant and fleet operations data.

Five workloads, each a composition of DataFrame operators:

* device health: sensor statistics per controller, variability rank, error roll-up
  and a temperature status label (``fleetlens.plans.device_health``);
* order extract: status-filtered order/bike join with defaults, de-duplication and
  lenient typing of untyped extracts (``fleetlens.plans.orders``);
* location ingest: recency filter, address splitting and JSON inbox messages, in
  batch and as a stream (``fleetlens.plans.locations``, ``fleetlens.streaming``);
* repair-order export: nested JSON documents sent to a customer service, with one
  delivery outcome per item (``fleetlens.plans.repairs``);
* charges fetch: one GET per time window, replies expanded into charge rows
  (``fleetlens.plans.charges``).
"""

__version__ = "0.1.0"
