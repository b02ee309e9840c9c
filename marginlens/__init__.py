"""marginlens: sales and margin analytics on Spark.

Loads a normalised sales database (order lines, headers, products, cost and
price histories, offers, customers, stores, sales people, territories), prices
every order line at the cost valid on its order date, publishes a star schema
(``fact_sales``, ``dim_product``, ``dim_store``, ``dim_date``) and answers the
margin questions asked of it: which products earn margin, where each product
sits on the volume-margin matrix, what discounts cost, which products make 80%
of revenue, and how regions and stores perform.

Every job is a lazy DataFrame plan; Spark's optimizer chooses the physical
strategy. See ``marginlens.jobs`` for one runnable entry point per report.
"""

__version__ = "0.1.0"
