from matchflow.cli import main
from matchflow.llm.jobs import JOBS

main(jobs=JOBS, program="matchflow.llm")
