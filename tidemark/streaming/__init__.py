"""Structured Streaming jobs. Each runs ``foreachBatch`` over a message stream, writes every
micro-batch into its own ``batch_id=<n>`` folder (so a retried batch replaces itself) and keeps
its progress in a checkpoint folder paired with its output folder."""
