"""Writers: message topics, keyed tables maintained by upsert, document indexes and a console tap.

Writers only append. Those used from a streaming ``foreachBatch`` tag rows
with their batch id and are read back as the latest row per key, so a batch
delivered twice leaves the target unchanged.
"""
