from riskloom.cli import main
from riskloom.llm import jobs

main(modules=[jobs], description="Preparing text corpora on Spark.")
