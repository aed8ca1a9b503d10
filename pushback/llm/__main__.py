from pushback.llm.cli import main

main()
