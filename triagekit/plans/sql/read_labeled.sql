-- No final table exists, so the labelled table resolves to the checkpoint, unchanged.
SELECT * FROM pseudolabel_checkpoint
